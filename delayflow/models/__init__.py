"""The delay classifier and regressor, with their vocabularies, evaluation and storage."""
