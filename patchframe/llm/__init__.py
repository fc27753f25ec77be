"""Preparation of text corpora for training language models.

Every operator takes and returns Spark DataFrames.  ``flat`` holds the NumPy
kernels that several operators run inside ``mapInArrow`` tasks, and
``components`` the distributed connected components.
"""
