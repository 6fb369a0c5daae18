SELECT * FROM labelled WHERE area = 'Database'
