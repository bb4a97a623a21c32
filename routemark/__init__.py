"""Label API audit logs with the operation that each request called, using Apache Spark."""
