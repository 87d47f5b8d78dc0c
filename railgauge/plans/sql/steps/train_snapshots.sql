FROM ${load_train_snapshots} ORDER BY numero, data_rilevazione
