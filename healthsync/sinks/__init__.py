"""Writers: snapshots, payload files, database tables and delivery to the destination."""
