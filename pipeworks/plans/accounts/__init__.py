"""Jobs over ``account_ops``, a bank's log of account operations. Rows with the same ``op_id`` are duplicates."""
