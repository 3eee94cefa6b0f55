"""Operators for preparing language-model training text: extraction, filtering,
deduplication, decontamination, redaction and tokenisation."""
