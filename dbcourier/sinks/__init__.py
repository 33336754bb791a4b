"""Writers: CSV exports, load scripts and JDBC loads."""
