"""Preparing text corpora for language-model training: cleaning, removing
copies, mixing, packing, scoring and formatting. Nothing else in the library
depends on this subpackage."""
