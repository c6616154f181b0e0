"""Generic DataFrame operators, independent of the notification data model."""
