"""Modelling on survey answers with Spark ML: categorical and multi-answer
encoding, a role classifier and a salary regressor."""
