"""Generic DataFrame operators that are independent of the CRM and tolerate key skew."""
