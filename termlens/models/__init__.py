"""Models trained on word counts: authorship, styles, topics and word vectors."""
