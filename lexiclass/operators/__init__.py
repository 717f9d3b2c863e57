"""DataFrame operators: corpus preparation, training, scoring, evaluation,
corpus profiling, sketches and revision logs."""
