SELECT * FROM {{write_labelled_csv}}
