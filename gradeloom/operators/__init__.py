"""DataFrame-to-DataFrame transformations.

Writing output is left to ``gradeloom.jobs``. Most operators are lazy, but those that number, sample or salt
rows trigger a Spark job when called and may stage intermediate data in the shared directory.
"""
