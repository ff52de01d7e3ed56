"""Training, scoring, persistence and evaluation of text classifiers."""
