"""DataFrame transformations: the steps that build the two fact tables, and general-purpose
operators (`joins`, `ordered`, `quantiles`, `graph`) that are robust to key skew.
"""
