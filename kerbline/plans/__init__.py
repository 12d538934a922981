"""Batch jobs and analyses, implemented as functions over DataFrames and stores."""
