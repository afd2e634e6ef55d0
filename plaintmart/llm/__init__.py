"""Text preparation for language-model training: extraction, filtering, deduplication, mixing and token files.

Nothing else in the library imports this subpackage. Unless documented otherwise, each operator adds its
output columns and returns one row per input row, including duplicate rows and rows with null ids. Input
columns with the same name as an output column are replaced, and all others pass through unchanged.
"""
