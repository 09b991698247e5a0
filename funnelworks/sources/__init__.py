"""Feed readers, file and database connectors, table writes and the load audit."""
