"""Dimensional modelling: the calendar dimension, surrogate keys, SCD Type 2 history and star joins."""
