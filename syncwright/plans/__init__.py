"""The jobs: each takes the tables it reads (or a source folder) and returns a DataFrame."""
