"""Public tokenizer files, opened in the Python process that uses them."""

from __future__ import annotations

import os


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file: ``name`` itself if absolute, else below ``$TOKENIZER_DIR``."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
