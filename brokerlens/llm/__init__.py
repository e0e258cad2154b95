"""Preparation of text corpora for training language models, as Spark jobs.

Every module holds one operator with a general interface (DataFrames and
parameters in, a DataFrame out) and a thin function of (spark, folder) that
applies it to the tables of that folder.
"""
