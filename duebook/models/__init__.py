"""Spark ML models trained on the loan history.

Each prediction job reads only data delivered on or before its ``run_date``. It saves its model
under ``output_dir`` and scores with the saved copy, so the results match the deployable model.
"""
