"""Generic DataFrame transformations, independent of the person schema, storage paths and brokers."""
