"""Where messages come from and where results go: tables, message files,
the live JSON feed, the corpus CSV, the message store and snapshot sink."""
