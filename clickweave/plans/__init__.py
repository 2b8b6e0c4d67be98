"""Pipelines and jobs: operators chained over the tables of a data folder."""
