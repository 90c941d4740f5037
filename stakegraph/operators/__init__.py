"""DataFrame transformations for ownership graphs.

A *lot* is one row of ``src``, ``dst`` and ``share``: ``src`` owns that fraction of ``dst``. A *stake*
is the sum of a pair's lots. Where an operator takes ``by``, those columns partition the stakes into
independent graphs, such as one per site, that are all processed in the same Spark jobs.
"""
