SELECT greatest(($saved_mark), max(version)) FROM bronze_commits WHERE checkpointed
