"""DataFrame-to-DataFrame transformations.

Operators write no output. Most are lazy; those that iterate or reuse an intermediate result first
materialize it in the shared checkpoint directory. All are designed for skewed data, where a single
key may account for a third of the rows.
"""
