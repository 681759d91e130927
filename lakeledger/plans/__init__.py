"""Composed jobs: the batch ETL run and the named queries over a dataset folder."""
