"""Writers: atomic folders of JSON lines or tables, and message-bus publishing."""
