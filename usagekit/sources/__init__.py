"""Sources and sinks: table folders, text, LIBSVM, JDBC, catalog tables and topics."""
