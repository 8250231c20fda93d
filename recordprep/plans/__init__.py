"""The staged load and the named jobs that run over a folder of tables."""
