"""Preparation of text corpora for language-model training: language labels,
quality rules, near-duplicates, language-model scores, source mixing, main-text
extraction, chat rendering, tokenisation and record files."""
