"""Generic DataFrame operators, independent of the invoice and book schemas."""
