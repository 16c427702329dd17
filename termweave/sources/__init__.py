"""Reading and writing: fixed schemas, the dictionary tables, registry files, validation and publishing."""
