"""Writers: CSV folders (single file or many) and JDBC tables (replace, append, transactional upsert), with a JDBC read-back."""
