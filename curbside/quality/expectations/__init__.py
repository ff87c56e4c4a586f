"""The `expect_*` checks, grouped by category.

Set bounds with `min_value`, `max_value` and `strictly`. Use `.where(condition)` to filter the rows
an expectation applies to, and `.per(*columns)` to evaluate an aggregate expectation per group.
Comparisons with null pass unless the expectation documents otherwise.
"""
