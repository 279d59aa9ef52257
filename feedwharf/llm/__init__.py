"""Operators that prepare text corpora for language-model training. Nothing else in the package depends on them.

All operators follow these conventions, and document any further edge cases in their own docstrings:

* An operator reads only its documented columns, so extra columns never cause name collisions.
* Ids are integers. Rows with a null id are dropped, and rows are deduplicated by id, keeping the one that sorts last.
* Null text is treated as an empty string. Text is never truncated.
* An empty input returns an empty result with the usual schema.
* Intermediate results are written to the cluster's shared storage, so a job survives the loss of any executor.
"""
