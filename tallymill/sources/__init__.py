"""I/O utilities: text files, record formats, atomic output publishing, stored tables and scratch space."""
