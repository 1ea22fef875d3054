"""Jobs: operators wired to the tables of a data folder.

Every public job takes ``(spark, folder, **parameters)`` and returns a
DataFrame; jobs whose purpose includes output files write them below the
shared work folder (or a path given by the caller) and return what they
wrote, read back.
"""
