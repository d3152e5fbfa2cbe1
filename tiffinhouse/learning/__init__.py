"""Machine learning models that forecast payouts and inform the bonus programme."""
