"""Result tables maintained by incremental loads and streaming queries."""
