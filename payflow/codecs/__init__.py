"""JSON wire formats for payments, transactions and volume windows.

Decoders accept any batch or streaming DataFrame with a ``msg_value`` column and preserve its other
columns, so each message can be traced to its source offset or file.
"""
