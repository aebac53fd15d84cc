"""Spark ML models trained on running activities. Each job saves its model, its output and a metrics report."""
