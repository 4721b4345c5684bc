"""Jobs composing the operators into the named queries."""
