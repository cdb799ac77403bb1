"""Statistical models of the daily metrics.

Models are trained on *readings*, the metric rows before gap filling, because imputed values are
not real observations.
"""
