"""lexiclass: a Naive Bayes text classifier built from Spark DataFrame operators.

Training learns class priors and add-one smoothed per-class word document
frequencies from labelled lines or table rows; scoring sums natural-log
probabilities over every token of a document; prediction takes the best
class.  Every step is a function from DataFrames to DataFrames made of
Spark's built-in expressions, and the model is kept as two distributed
tables, so neither the corpus nor the vocabulary has to fit on one machine.
"""

from lexiclass.operators.training import Model, fit

__all__ = ["Model", "fit"]
