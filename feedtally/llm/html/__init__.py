"""Extract the main text of web pages using a model trained on their HTML elements."""

from feedtally.llm.html.extraction import MainTextExtractor
from feedtally.llm.html.layouts import self_labelled

__all__ = ["MainTextExtractor", "self_labelled"]
