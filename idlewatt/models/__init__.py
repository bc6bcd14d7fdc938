"""Forecasting, risk scoring, clustering and anomaly detection models, all fitted on Spark.

Predictive models are trained on dates before ``cutoff`` and evaluated on dates from ``cutoff``
onwards, returning the actual value alongside each prediction. Features use only historical data to
avoid leakage, so the measured accuracy reflects expected out-of-sample performance.
"""

# Round predictions to remove floating-point noise from non-deterministic summation order.
PREDICTION_DECIMALS = 6
