"""Table-level building blocks: DataFrames in, one DataFrame out.

Cleaning and quarantine, nested-document models, dense numbering, label
repair, key audits, cross-catalogue overlap, graph walks, sketches and the
group-or-person classifier. None of them reads or writes storage.
"""
