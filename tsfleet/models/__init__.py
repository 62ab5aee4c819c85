"""Per-series numerical kernels run inside Spark tasks (grouped pandas UDFs).

Spark partitions and shuffles the series; these kernels only do the
recursions that cannot be written as column expressions: Kalman filtering
for ARIMA likelihoods, penalised least squares for the trend-seasonal
model, tree growing and small recurrent networks.
"""
