"""Preparation of language-model training data: filtering, near-duplicate
removal, mixing, tokenising and output of documents, pages, chats and vectors."""
