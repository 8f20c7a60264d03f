"""Codes that taxi meters report, with their standard labels."""

# Default label for a vendor or zone attribute with no lookup entry.
UNKNOWN = "Unknown"

# Meter vendor names by vendor ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone",
}

# Payment method labels by payment type code.
PAYMENT_TYPES = {
    0: "Flex Fare trip",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate labels by rate code.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Store-and-forward flag value for a trip record that the meter buffered before sending.
STORE_AND_FORWARD_YES = "Y"
