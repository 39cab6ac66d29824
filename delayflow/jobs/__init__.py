"""Job entry points that read and write workspace datasets."""
