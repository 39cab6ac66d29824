"""Text corpus preprocessing for language model training.

Each operator is a module that takes and returns DataFrames; ``plans`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
