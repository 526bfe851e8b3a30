"""Run individual steps of the two fact pipelines on a source directory, with default settings.

Each step returns its derived columns alongside the row's key columns, so an unexpected value can be
traced to the rule that produced it. The rules are implemented in `tillbook.operators`.
"""
