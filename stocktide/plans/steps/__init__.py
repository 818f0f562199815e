"""Individual load, projection and report steps that can be run in isolation.

Use these to inspect intermediate results when debugging. They contain no business logic of
their own: each calls the same operator as the full job.
"""
