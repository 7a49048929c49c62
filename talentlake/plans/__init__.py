"""Stage jobs that chain the operators over a lake, and named jobs over a folder of tables."""
