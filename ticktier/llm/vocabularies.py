"""Where the files of public tokenizers lie."""

from __future__ import annotations

import os


def vocabulary_path(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
