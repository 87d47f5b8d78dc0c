-- However the polls are batched, the stream stores what the batch load does.
FROM ${load_train_snapshots}
