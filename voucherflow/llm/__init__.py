"""Operators that prepare a text corpus for training language models.

See README.md in this folder for an overview. All operators follow these conventions:

* Words are delimited by ASCII whitespace. Null text is treated as empty.
* Words, n-grams and lines are compared by 64-bit hashes, and sets of them by 128-bit digests.
* An operator reads only its documented columns. Passthrough columns may have any name, and are
  overwritten if they collide with an output column.
* Empty input gives an empty result with the usual schema.
* Intermediate tables are staged as Parquet in ``spark.checkpoint.dir``, so losing an executor only
  reruns the current step. An operator deletes all of them except the last, which backs its result.
"""
