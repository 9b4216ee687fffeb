"""Writers: tables, quarantine splits, JSON logs, console and topics."""
