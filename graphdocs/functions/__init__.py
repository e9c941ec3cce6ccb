"""Column expressions: the statement grammars, entity-name rules, literal decoding and lookup norms."""
