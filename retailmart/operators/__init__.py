"""DataFrame transformations that implement the jobs' logic.

Operators are independent of the warehouse. Those that reuse an intermediate result materialize it in scratch space.
"""
