"""Warehouse models: silver views, gold tables and metrics, all derived from the bronze tables."""
